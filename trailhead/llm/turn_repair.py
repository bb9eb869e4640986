"""The cheapest repair of conversations whose turns are blank, repeated, cut off or out of order.

A repaired conversation is empty or an optional system turn and then pairs of user and assistant turns.
Its turns come from edits: keep a turn, give it another role, delete it, or insert an empty one. Of the
cheapest edits those with the least audit (their letters in order) are taken.

A conversation is cut into chunks of turn numbers. For each chunk the costs between any two states of
the role order are found backwards, turn by turn. The nodes on cheapest arcs are then ranked by the next
1, 2, 4, 8 ... letters of their audits: a rank and the rank where its pointer leads make the rank for
twice the length. Ranks compare whole audits at once and the doubled pointers read them out. Chunks are
chained by their costs and ranks, so a conversation of any length is many small pieces of work.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailhead.llm.components import save
from trailhead.llm.digests import joined_digests

CHUNK_BITS = 10  # turn numbers of a chunk: 1,024
BLANKS = "\t\n\x0b\x0c\r "
RETYPE, DELETE, INSERT, CUT_OFF = 2, 3, 2, 1  # costs; CUT_OFF for each truncated turn that stays
FAR = 1 << 40

# States of the role order: nothing yet, after system, after user, after assistant.
STATES = 4
AFTER = {"s": [1, -1, -1, -1], "u": [2, 2, -1, 2], "a": [-1, -1, 3, -1], "-": [-1] * 4}
WANTED = np.array([2, 2, 3, 2])  # state after a turn with the role that the order asks for
ENDINGS = {0: "", 1: "UA", 2: "A", 3: ""}  # turns to add where a conversation ends in a state
NODES_AT_ONCE = 1 << 20
PLAN = "cost array<long>, rank array<long>, steps array<string>"
WAY = "cost long, picks array<int>, ending string"

# Steps, ranked as their audit letters D, I, K, R.
STEP_RANK = {"D": 1, "I": 2, "K": 3, "R": 4}


def _choose(initials: np.ndarray, faults: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Costs, letters and pointers of all nodes (chunk, end state, turn, state); chunks end at the last column."""
    n, m = initials.shape
    cost = np.full((n, STATES, m + 1, STATES), FAR, np.int64)
    cost[:, range(STATES), m, range(STATES)] = 0
    letter = np.zeros(cost.shape, np.int8)
    state = np.arange(STATES)
    leads = np.broadcast_to(m * STATES + state, cost.shape[:2] + (STATES,)).copy()[:, :, None, :].repeat(m + 1, 2)
    after = np.full((256, STATES), -1)
    for k, v in AFTER.items():
        after[ord(k)] = v
    for i in range(m - 1, -1, -1):
        later = cost[:, :, i + 1]
        stays = ~np.isin(faults[:, i], [ord("b"), ord("d")])
        extra = np.where(stays, np.where(faults[:, i] == ord("t"), CUT_OFF, 0), FAR)[:, None, None]
        to = after[initials[:, i]]
        keep = np.take_along_axis(later, np.broadcast_to(np.maximum(to, 0)[:, None], later.shape), 2)
        keep = np.where(to[:, None] < 0, FAR, keep) + extra
        options = [later + DELETE, keep, later[..., WANTED] + RETYPE + extra]
        best = np.minimum.reduce(options)
        for _ in range(2):  # from no state more than two insertions pay
            best = np.minimum(best, best[..., WANTED] + INSERT)
        here, there = i * STATES, (i + 1) * STATES
        arcs = [
            (STEP_RANK["R"], options[2], there + WANTED),
            (STEP_RANK["K"], options[1], there + np.maximum(to, 0)[:, None]),
            (STEP_RANK["I"], best[..., WANTED] + INSERT, here + WANTED),
            (STEP_RANK["D"], options[0], there + state),
        ]
        for rank, price, target in arcs:  # the least letter comes last and wins
            cheapest = (price == best) & (best < FAR)
            letter[:, :, i][cheapest] = rank
            leads[:, :, i][cheapest] = np.broadcast_to(target, best.shape)[cheapest]
        cost[:, :, i] = best
    return cost, letter, leads


def _plan(initials: list[str], faults: list[str]) -> list[dict]:
    """For each chunk and each pair of first and last state: least cost, rank of the least audit, and its steps."""
    m = max(map(len, initials))
    grid = lambda rows: np.frombuffer("".join(r.rjust(m, "-") for r in rows).encode("ascii"), np.uint8).reshape(-1, m)
    marks = grid(initials)
    cost, letter, leads = _choose(marks, grid(faults))
    n = len(initials)
    size = (m + 1) * STATES
    pointer = (leads + (np.arange(n * STATES) * size).reshape(n, STATES, 1, 1)).ravel()
    rank, doubled, length = letter.ravel().astype(np.int64), [pointer], 1
    while length < 3 * m:  # at most two insertions before each turn
        rank = np.unique(rank * (rank.max() + 1) + rank[pointer], return_inverse=True)[1]
        pointer, length = pointer[pointer], 2 * length
        doubled.append(pointer)
    starts = np.array([m - len(x) for x in initials])
    heads = np.arange(n * STATES).reshape(n, 1, STATES) * size + (starts * STATES)[:, None, None] + np.arange(STATES)[:, None]
    paths = heads.reshape(-1, 1)
    for hop in reversed(doubled[:-1]):
        paths = np.stack([paths, hop[paths]], 2).reshape(len(paths), -1)
    steps, states = letter.ravel()[paths], paths % STATES
    # Steps that set a role say which: U and A insert a turn, u and a change one.
    user = WANTED[states] == 2
    text = np.array([b"\0", b"D", b"", b"K", b""], "S1")[steps]
    text[steps == STEP_RANK["I"]] = np.where(user, b"U", b"A")[steps == STEP_RANK["I"]]
    text[steps == STEP_RANK["R"]] = np.where(user, b"u", b"a")[steps == STEP_RANK["R"]]
    lines = [bytes(x).replace(b"\0", b"").decode() for x in text]
    heads = heads.reshape(n, -1)
    return [
        {"cost": cost.ravel()[h].tolist(), "rank": rank[h].tolist(), "steps": lines[k * 16 : k * 16 + 16]}
        for k, h in enumerate(heads)
    ]


def plan_chunk(initials: pd.Series, faults: pd.Series) -> pd.DataFrame:
    """``_plan`` for chunks of any lengths, those of like length together."""
    order, out, first = np.argsort(initials.str.len(), kind="stable"), [None] * len(initials), 0
    sizes = initials.str.len().to_numpy()[order]
    while first < len(order):
        fits = (sizes[first:] + 1) * np.arange(1, len(order) - first + 1) * STATES * STATES <= NODES_AT_ONCE
        last = first + max(1, int(fits.sum()))
        rows = order[first:last]
        for k, plan in zip(rows, _plan(initials.iloc[rows].tolist(), faults.iloc[rows].tolist())):
            out[k] = plan
        first = last
    return pd.DataFrame(out, columns=["cost", "rank", "steps"])


def chain_chunks(cost: pd.Series, rank: pd.Series) -> pd.DataFrame:
    """The cheapest and then least way through all chunks of a conversation: which pair of states in each."""
    out = []
    for costs, ranks in zip(cost, rank):
        rest, ways = [2 * len(ENDINGS[s]) for s in range(STATES)], []
        for c, r in zip(reversed(costs), reversed(ranks)):
            best = [min((c[s * 4 + e] + rest[e], r[s * 4 + e], e) for e in range(STATES)) for s in range(STATES)]
            rest = [b[0] for b in best]
            ways.append([b[2] for b in best])
        state, picks = 0, []
        for way in reversed(ways):
            picks.append(state * 4 + way[state])
            state = way[state]
        out.append((rest[0], picks, ENDINGS[state]))
    return pd.DataFrame(out, columns=["cost", "picks", "ending"])


def steps_by_row(steps: pd.Series, copies: pd.Series) -> pd.Series:
    """The steps of each distinct turn of a chunk, those of its copies and of insertions before it included."""
    out = []
    for text, counts in zip(steps, copies):
        each, ends = re.findall("[UA]*[DKua]", text), np.cumsum(counts)
        out.append(["".join(each[e - c : e]) for e, c in zip(ends, counts)])
    return pd.Series(out)


def _turns(turns: DataFrame) -> DataFrame:
    t = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return t.withColumn("digest", F.md5("text"))


def _count(text: str, letter: str) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(letter)))


def chunk_plans(turns: DataFrame) -> DataFrame:
    """One row per conversation and chunk: its distinct turns in order, their faults, and a plan for every two states."""
    full = F.rtrim("text", F.lit(BLANKS))
    t = _turns(turns).withColumn("blank", full == "").withColumn("cut", ~F.substring(full, -1, 1).isin(".", "!", "?"))
    # Long texts stay behind: a turn is known by its role and digest, and by how its text starts for the order.
    key = ["conv_id", "turn", "role", F.substring("text", 1, 32).alias("head"), "digest", "blank", "cut"]
    rows = t.groupBy(*key).agg(F.count(F.lit(1)).alias("n"))
    rows = rows.withColumn("at", F.struct("turn"))  # compares with null first
    seen = rows.groupBy("conv_id", "role", "digest").agg(F.min("at").alias("seen"))
    rows = rows.join(seen, ["conv_id", "role", "digest"])
    first = F.when(F.col("blank"), "b").when(F.col("at") > F.col("seen"), "d").when(F.col("cut"), "t").otherwise(".")
    again = F.when(F.col("blank"), "b").otherwise("d")
    initial = F.substring("role", 1, 1)
    initial = F.when(initial.isin("s", "u", "a"), initial).otherwise("-")
    held = F.struct(
        "turn", "role", "head", "digest", F.col("n").cast("int").alias("n"), initial.alias("initial"),
        F.concat(first, F.repeat(again, F.col("n").cast("int") - 1)).alias("faults"),
    )
    rows = rows.withColumn("chunk", F.coalesce(F.shiftright("turn", CHUNK_BITS), F.lit(-(2**62))))
    c = rows.groupBy("conv_id", "chunk").agg(
        F.array_sort(F.collect_list(held)).alias("rows"), F.min("turn").alias("least"), F.max("turn").alias("most")
    )
    c = c.withColumn("faults", F.array_join("rows.faults", ""))
    c = c.withColumn("initials", F.array_join(F.transform("rows", lambda r: F.repeat(r["initial"], r["n"])), ""))
    return c.withColumn("plan", F.pandas_udf(plan_chunk, PLAN)("initials", "faults"))


def repair(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The repaired turns of all conversations and an account of each conversation.

    ``turns`` has ``conv_id`` (long), ``turn``, ``role`` and ``text``; other columns are left out. Turns are
    ordered by ``turn`` (null first), ties by role and text. A blank turn and one whose role and text were
    seen before are always deleted. Null roles and texts count as empty. An empty table gives two empty ones.

    Repaired turns: ``conv_id, chunk, place, step, role, text``, ordered by the middle three. Accounts:
    ``conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit``, the audit with a letter for each edit.
    """
    plans = save(chunk_plans(turns), "turn_plans")
    legal = "(?=su|ua|au)"
    chunks = F.array_sort(F.collect_list(F.struct("chunk", "plan.cost", "plan.rank", "ends")))
    numbers = plans.withColumn("ends", F.concat(F.substring("initials", 1, 1), F.substring("initials", -1, 1))).withColumn(
        "distinct", F.size(F.array_compact(F.array_distinct("rows.turn")))
    )
    account = numbers.groupBy("conv_id").agg(
        (F.max("most") - F.min("least") + 1 - F.sum("distinct")).alias("gaps"),
        F.sum(_count("faults", "b")).alias("blank"),
        F.sum(_count("faults", "d")).alias("duplicate"),
        F.sum(_count("faults", "t")).alias("truncated"),
        F.sum(F.length("initials") - 1 - F.regexp_count("initials", F.lit(legal))).alias("illegal"),
        chunks.alias("chunks"),
    )
    # Turns that meet between chunks: the last of one and the first of the next.
    meets = F.zip_with(F.slice("chunks.ends", 1, F.size("chunks") - 1), F.slice("chunks.ends", 2, F.size("chunks")),
                       lambda a, b: F.concat(F.substring(a, 2, 1), F.substring(b, 1, 1)))
    wrong = F.size(F.filter(meets, lambda x: ~x.isin("su", "ua", "au")))
    account = account.withColumn("illegal", F.col("illegal") + wrong).withColumn("gaps", F.coalesce("gaps", F.lit(0)))
    account = save(account.withColumn("way", F.pandas_udf(chain_chunks, WAY)("chunks.cost", "chunks.rank")), "turn_accounts")

    picks = account.select("conv_id", F.explode(F.arrays_zip("chunks.chunk", "way.picks")).alias("p"))
    picks = picks.select("conv_id", F.col("p.chunk").alias("chunk"), F.col("p.picks").alias("pick"))
    chosen = plans.join(picks, ["conv_id", "chunk"]).select("conv_id", "chunk", "rows", F.expr("plan.steps[pick]").alias("steps"))
    chosen = save(chosen, "turn_steps")

    parts = F.transform(F.array_sort(F.collect_list(F.struct("chunk", "steps"))), lambda x: x["steps"])
    audits = chosen.groupBy("conv_id").agg(F.array_join(parts, "").alias("audit"))
    account = account.join(audits, "conv_id")
    audit = F.translate(F.concat("audit", "way.ending"), "UAua", "IIRR")
    report = account.select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", F.col("way.cost").alias("cost"), audit.alias("audit")
    )

    rows = chosen.withColumn("edit", F.pandas_udf(steps_by_row, "array<string>")("steps", "rows.n"))
    rows = rows.select("conv_id", "chunk", F.posexplode(F.arrays_zip("rows", "edit")).alias("place", "r"))
    rows = rows.select("conv_id", "chunk", "place", "r.rows.*", F.translate("r.edit", "D", "").alias("edit"))
    key = ["conv_id", "role", "digest"]
    rows = rows.filter("edit != ''").select(*key, "chunk", "place", "edit", F.struct("turn").alias("at"))
    texts = _turns(turns).withColumn("at", F.struct("turn"))
    rows = texts.join(rows, [*key, "at"]).dropDuplicates([*key, "at"])
    last = account.filter("way.ending != ''").select(
        "conv_id", F.lit(2**62).alias("chunk"), F.lit(0).alias("place"), F.col("way.ending").alias("edit"), F.lit("").alias("role"), F.lit("").alias("text")
    )
    rows = rows.select(*last.columns).unionByName(last)
    rows = rows.select("*", F.posexplode(F.split("edit", "")).alias("step", "letter")).filter("letter != ''")
    named = {"U": "user", "u": "user", "A": "assistant", "a": "assistant"}
    role = F.coalesce(F.create_map(*[F.lit(x) for kv in named.items() for x in kv])[F.col("letter")], "role")
    text = F.when(F.col("letter").isin("U", "A"), "").otherwise(F.col("text"))
    return rows.select("conv_id", "chunk", "place", "step", role.alias("role"), text.alias("text")), report


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """The account of every ``conv_id`` of ``conversations`` with a digest of its repaired turns.

    The digest is over ``role:text`` of all turns, joined by line breaks. A conversation without turns has
    zeros, an empty audit and the digest of nothing.
    """
    repaired, report = repair(turns)
    order = ["chunk", "place", "step"]
    lines = repaired.withColumn("repaired_sha256", F.concat("role", F.lit(":"), "text"))
    digests = joined_digests(lines, "conv_id", order, ["repaired_sha256"], "\n")
    all_ids = conversations.select("conv_id").distinct()
    out = all_ids.join(report, "conv_id", "left").join(digests, "conv_id", "left")
    zeros = {c: 0 for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")}
    nothing = F.sha2(F.lit(""), 256)
    return out.fillna({**zeros, "audit": ""}).withColumn("repaired_sha256", F.coalesce("repaired_sha256", nothing))
