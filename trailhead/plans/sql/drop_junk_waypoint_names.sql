-- Waypoints whose trimmed, case-folded name is not a junk marker; null names stay.
WITH w AS (SELECT *, lower(regexp_replace(name, '^\s+|\s+$', '', 'g')) AS n FROM waypoints)
SELECT file, seq, name, lat, lon FROM w
WHERE name IS NULL OR NOT (
  n IN ('start', 'end', 'finish', 'left', 'right', 'turn left', 'turn right', 'u-turn', 'keep straight',
        lower('Αρχή'), lower('Τέλος'), lower('Στροφή αριστερά'))
  OR regexp_full_match(n, '(wpt[0-9]+|gc[0-9]+|waypoint [0-9]+|point [0-9]+|[0-9]+)'))
