"""SQL fragments shared by the statements that restate the jobs."""

CURRENT_SNAPSHOTS_CTE = """
cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY srcid, destid, doj, doi ORDER BY loaded_at DESC) AS rn
    FROM transactions) WHERE rn = 1
),
h AS (SELECT * FROM cur WHERE dbd >= 15)
"""

LABELS_CTE = """
labels AS (SELECT DISTINCT doj, srcid, destid, final_seatcount FROM train WHERE final_seatcount IS NOT NULL)
"""


def ieee(num: str, den: str) -> str:
    """IEEE division spelled out, as DuckDB may return null on a zero divisor."""
    return (f"(CASE WHEN ({den}) = 0 THEN (CASE WHEN ({num}) > 0 THEN 'inf'::DOUBLE "
            f"WHEN ({num}) < 0 THEN '-inf'::DOUBLE WHEN ({num}) IS NULL THEN NULL ELSE 'nan'::DOUBLE END) "
            f"ELSE ({num})::DOUBLE / ({den}) END)")
