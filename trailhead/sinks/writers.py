"""Writers: lines of GPX and KML documents, delimited reports, daily history files, history chunks, grid layers.

Documents are made as *lines*: every header, tag and point is one row with a sort key, and
:mod:`trailhead.sinks.documents` writes the lines of each target path as one file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trailhead.functions.timefn import format_iso_utc

GPX_HEADER = (
    '<?xml version="1.0" encoding="UTF-8"?>\n'
    '<gpx version="1.1" creator="trailhead" xmlns="http://www.topografix.com/GPX/1/1">'
)
GPX_FOOTER = "</gpx>"
KML_HEADER = '<?xml version="1.0" encoding="UTF-8"?>\n<kml xmlns="http://www.opengis.net/kml/2.2">\n<Document>'
KML_FOOTER = "</Document>\n</kml>"


def xml_escape(c: Column) -> Column:
    """Escape the five XML special characters."""
    for a, b in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&apos;")):
        c = F.replace(c, F.lit(a), F.lit(b))
    return c


def fmt_number(c: Column, digits: int = 9) -> Column:
    """Fixed-point text with trailing zeros removed (never scientific notation)."""
    s = F.format_string(f"%.{digits}f", c)
    return F.regexp_replace(F.regexp_replace(s, r"0+$", ""), r"\.$", "")


def fmt_time(c: Column) -> Column:
    """ISO-8601 UTC with ``Z``; microseconds only when present."""
    whole = F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss")
    frac = F.unix_micros(c) % F.lit(1_000_000)
    return F.when(frac == 0, F.concat(whole, F.lit("Z"))).otherwise(
        F.concat(whole, F.lit("."), F.lpad(frac.cast("string"), 6, "0"), F.lit("Z"))
    )


def _line(target: Column, section: int, k1, k2, k3, text: Column) -> Column:
    return F.struct(
        target.alias("target"),
        F.struct(
            F.lit(section).alias("s"),
            (k1 if isinstance(k1, Column) else F.lit(k1)).cast("bigint").alias("a"),
            (k2 if isinstance(k2, Column) else F.lit(k2)).cast("bigint").alias("b"),
            (k3 if isinstance(k3, Column) else F.lit(k3)).cast("bigint").alias("c"),
        ).alias("k"),
        text.alias("line"),
    )


def _point_children(ele: Column, time: Column, name: Column | None = None) -> Column:
    parts = [
        F.when(ele.isNotNull(), F.concat(F.lit("<ele>"), fmt_number(ele, 3), F.lit("</ele>"))).otherwise(F.lit("")),
        F.when(time.isNotNull(), F.concat(F.lit("<time>"), fmt_time(time), F.lit("</time>"))).otherwise(F.lit("")),
    ]
    if name is not None:
        parts.append(F.when(name.isNotNull(), F.concat(F.lit("<name>"), xml_escape(name), F.lit("</name>"))).otherwise(F.lit("")))
    return F.concat(*parts)


def _pt(tag: str, lat: Column, lon: Column, children: Column) -> Column:
    return F.concat(
        F.lit(f'<{tag} lat="'), fmt_number(lat), F.lit('" lon="'), fmt_number(lon), F.lit('">'), children, F.lit(f"</{tag}>")
    )


_BIG = 2**62


def gpx_lines(
    tracks: DataFrame | None = None,
    waypoints: DataFrame | None = None,
    routes: DataFrame | None = None,
    target: str = "target",
) -> DataFrame:
    """GPX 1.1 document lines per ``target``.

    ``tracks``: target, track_idx, segment_idx, seq, lat, lon, ele, time.
    ``waypoints``: target, seq, lat, lon, ele, time, name (optionally desc, cmt, src, sym).
    ``routes``: target, route_idx, seq, lat, lon, ele, time (optionally rname).
    """
    t = F.col(target)
    parts: list[DataFrame] = []
    frames = [df for df in (tracks, waypoints, routes) if df is not None]
    targets = frames[0].select(target)
    for df in frames[1:]:
        targets = targets.unionByName(df.select(target))
    targets = targets.distinct()
    parts.append(targets.select(_line(t, 0, 0, 0, 0, F.lit(GPX_HEADER)).alias("r")))
    parts.append(targets.select(_line(t, 9, 0, 0, 0, F.lit(GPX_FOOTER)).alias("r")))
    if waypoints is not None:
        extra = [c for c in ("cmt", "desc", "src", "sym", "type") if c in waypoints.columns]
        kids = _point_children(F.col("ele"), F.col("time"), F.col("name"))
        for c in extra:
            kids = F.concat(kids, F.when(F.col(c).isNotNull(), F.concat(F.lit(f"<{c}>"), xml_escape(F.col(c)), F.lit(f"</{c}>"))).otherwise(F.lit("")))
        parts.append(waypoints.select(_line(t, 1, F.col("seq"), 0, 0, _pt("wpt", F.col("lat"), F.col("lon"), kids)).alias("r")))
    if routes is not None:
        r = routes
        rn = F.col("rname") if "rname" in r.columns else F.lit(None).cast("string")
        heads = r.groupBy(target, "route_idx").agg(F.first(rn, ignorenulls=True).alias("_n"))
        head_text = F.concat(
            F.lit("<rte>"),
            F.when(F.col("_n").isNotNull(), F.concat(F.lit("<name>"), xml_escape(F.col("_n")), F.lit("</name>"))).otherwise(F.lit("")),
        )
        parts.append(heads.select(_line(t, 2, F.col("route_idx"), -1, 0, head_text).alias("r")))
        parts.append(heads.select(_line(t, 2, F.col("route_idx"), _BIG, 0, F.lit("</rte>")).alias("r")))
        kids = _point_children(F.col("ele"), F.col("time"))
        parts.append(r.select(_line(t, 2, F.col("route_idx"), F.col("seq"), 0, _pt("rtept", F.col("lat"), F.col("lon"), kids)).alias("r")))
    if tracks is not None:
        trk = tracks.select(target, "track_idx").distinct()
        seg = tracks.select(target, "track_idx", "segment_idx").distinct()
        parts.append(trk.select(_line(t, 3, F.col("track_idx"), -1, 0, F.lit("<trk>")).alias("r")))
        parts.append(trk.select(_line(t, 3, F.col("track_idx"), _BIG, 0, F.lit("</trk>")).alias("r")))
        parts.append(seg.select(_line(t, 3, F.col("track_idx"), F.col("segment_idx"), -1, F.lit("<trkseg>")).alias("r")))
        parts.append(seg.select(_line(t, 3, F.col("track_idx"), F.col("segment_idx"), _BIG, F.lit("</trkseg>")).alias("r")))
        kids = _point_children(F.col("ele"), F.col("time"))
        parts.append(
            tracks.select(
                _line(t, 3, F.col("track_idx"), F.col("segment_idx"), F.col("seq"), _pt("trkpt", F.col("lat"), F.col("lon"), kids)).alias("r")
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("r.target", "r.k", "r.line")


def kml_lines(placemarks_pts: DataFrame | None, placemarks_lines: DataFrame | None, target: str = "target") -> DataFrame:
    """KML document lines: Point placemarks for waypoints, one LineString per (group) for tracks.

    ``placemarks_pts``: target, seq, name, lat, lon, ele. ``placemarks_lines``: target,
    group_idx, seq, lat, lon, ele (optionally name).
    """
    t = F.col(target)
    frames = [df for df in (placemarks_pts, placemarks_lines) if df is not None]
    targets = frames[0].select(target)
    for df in frames[1:]:
        targets = targets.unionByName(df.select(target))
    targets = targets.distinct()
    parts = [
        targets.select(_line(t, 0, 0, 0, 0, F.lit(KML_HEADER)).alias("r")),
        targets.select(_line(t, 9, 0, 0, 0, F.lit(KML_FOOTER)).alias("r")),
    ]

    def coord(df_lat, df_lon, df_ele):
        base = F.concat(fmt_number(df_lon), F.lit(","), fmt_number(df_lat))
        return F.when(df_ele.isNotNull(), F.concat(base, F.lit(","), fmt_number(df_ele, 3))).otherwise(base)

    if placemarks_pts is not None:
        p = placemarks_pts
        name = F.when(F.col("name").isNotNull(), F.concat(F.lit("<name>"), xml_escape(F.col("name")), F.lit("</name>"))).otherwise(F.lit(""))
        text = F.concat(
            F.lit("<Placemark>"), name, F.lit("<Point><coordinates>"), coord(F.col("lat"), F.col("lon"), F.col("ele")),
            F.lit("</coordinates></Point></Placemark>"),
        )
        parts.append(p.select(_line(t, 1, F.col("seq"), 0, 0, text).alias("r")))
    if placemarks_lines is not None:
        ln = placemarks_lines
        groups = ln.groupBy(target, "group_idx").agg(
            F.first(F.col("name") if "name" in ln.columns else F.lit(None).cast("string"), ignorenulls=True).alias("_n")
        )
        name = F.when(F.col("_n").isNotNull(), F.concat(F.lit("<name>"), xml_escape(F.col("_n")), F.lit("</name>"))).otherwise(F.lit(""))
        parts.append(groups.select(_line(t, 2, F.col("group_idx"), -1, 0, F.concat(F.lit("<Placemark>"), name, F.lit("<LineString><coordinates>"))).alias("r")))
        parts.append(groups.select(_line(t, 2, F.col("group_idx"), _BIG, 0, F.lit("</coordinates></LineString></Placemark>")).alias("r")))
        parts.append(ln.select(_line(t, 2, F.col("group_idx"), F.col("seq"), 0, coord(F.col("lat"), F.col("lon"), F.col("ele"))).alias("r")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("r.target", "r.k", "r.line")


def csv_lines(rows: DataFrame, order: list[Column], target: str = "target") -> DataFrame:
    """CSV document lines per ``target``: a header and one line a row, text kept exactly."""
    names = [c for c in rows.columns if c != target]
    options = {"escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
    head = rows.select(target).distinct().select(_line(F.col(target), 0, 0, 0, 0, F.lit(",".join(names))).alias("r"))
    keys = [*order, *[F.lit(0)] * (3 - len(order))]
    body = rows.select(_line(F.col(target), 1, *keys, F.to_csv(F.struct(*names), options)).alias("r"))
    return head.unionByName(body).select("r.target", "r.k", "r.line")


def verbatim_csv(io):
    """CSV reader or writer options that keep text exactly, leading and trailing spaces included.

    Spark's CSV writer trims white space around values by default, which would alter
    names such as waypoint labels written with padding. Quotes are doubled, and a quoted
    value may hold line breaks.
    """
    io = io.option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
    return io.option("escape", '"').option("multiLine", True).option("lineSep", "\n")


def write_report(df: DataFrame, out: str, sep: str = " ; ", mode: str = "errorifexists") -> str:
    """Delimited text with a header and ISO-8601 UTC times."""
    cols = []
    for f in df.schema.fields:
        if f.dataType.typeName() == "timestamp":
            cols.append(format_iso_utc(F.col(f.name)).alias(f.name))
        elif f.dataType.typeName() == "array":
            cols.append(F.array_join(F.col(f.name).cast("array<string>"), " ").alias(f.name))
        else:
            cols.append(F.col(f.name))
    verbatim_csv(df.select(*cols).write.mode(mode)).option("header", True).option("sep", sep).csv(out)
    return out


def write_daily_history(fixes: DataFrame, out: str) -> DataFrame:
    """One time-sorted Parquet file per subject and UTC day under ``year=/day=/subject=`` folders.

    Returns one row per written file, computed by reading the files back. The
    shuffle uses the session's partition count explicitly: adaptive coalescing sizes
    partitions by bytes and would leave a few tasks to open thousands of small files
    one after another.
    """
    d = fixes.withColumn("year", F.year("day"))
    n = int(fixes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (
        d.repartition(n, "year", "day", "subject")
        .sortWithinPartitions("year", "day", "subject", "time")
        .write.mode("errorifexists")
        .partitionBy("year", "day", "subject")
        .parquet(out)
    )
    # With the schema given, a subject such as 007 stays text.
    back = d.sparkSession.read.schema(d.schema).parquet(out).withColumn("_f", F.input_file_name())
    return back.groupBy("_f", "subject", "year", "day").agg(
        F.count(F.lit(1)).alias("n_fixes"), F.min("time").alias("first_time"), F.max("time").alias("last_time")
    ).select("subject", F.col("year").cast("int").alias("year"), F.col("day").cast("date").alias("day"), "n_fixes", "first_time", "last_time")


def chunk_history(raw: DataFrame, out: str, n: int = 10_000) -> DataFrame:
    """JSON Lines parts of at most ``n`` records each; returns the record count of every part written."""
    raw.write.mode("errorifexists").option("maxRecordsPerFile", n).option("ignoreNullFields", False).json(out)
    back = raw.sparkSession.read.schema(raw.schema).json(out).withColumn("_f", F.input_file_name())
    return back.groupBy("_f").agg(F.count(F.lit(1)).alias("n_records")).select("n_records")
