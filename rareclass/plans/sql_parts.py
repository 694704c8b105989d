"""Shared pieces of the reference SQL that states what the jobs return.

The SQL runs in DuckDB over the same tables registered as views under their
names; tests compare each job with it.  The pieces are plain text; the
constants in the job modules are built from them.
"""

from rareclass.functions.columns import CATEGORICAL, NUMERIC

# Exact copies once.
DISTINCT_TICKETS = "tk AS (SELECT DISTINCT * FROM tickets)"
# Exact copies once, rows without a label left out.
LABELLED = "lab AS (SELECT DISTINCT * FROM tickets WHERE fraud IS NOT NULL)"
DISTINCT_INCOMING = "inc AS (SELECT DISTINCT * FROM incoming_tickets)"


def h(seed_sql: str, key_sql: str) -> str:
    """The md5-based hash of ``'<seed>:<key>'`` in DuckDB."""
    return (f"CAST(concat('0x', substr(md5(concat({seed_sql}, ':', CAST({key_sql} AS VARCHAR))), 1, 15)) "
            f"AS BIGINT)")


def vocabulary(src: str, code: str = "code") -> str:
    """(feature, value, code) numbered per feature in code-point order, null last."""
    parts = " UNION ALL ".join(f"SELECT DISTINCT '{c}' AS feature, {c} AS value FROM {src}" for c in CATEGORICAL)
    return (f"SELECT feature, value, CAST(row_number() OVER (PARTITION BY feature ORDER BY value ASC NULLS LAST)"
            f" - 1 AS INTEGER) AS {code} FROM ({parts})")


def long_features(src: str, key: str = "ticket_id") -> str:
    """(key, feature, value) with values as text, every feature."""
    cats = [f"SELECT {key}, '{c}' AS feature, CAST({c} AS VARCHAR) AS value FROM {src}" for c in CATEGORICAL]
    nums = [f"SELECT {key}, '{c}' AS feature, CAST({c} AS VARCHAR) AS value FROM {src}" for c in NUMERIC]
    return " UNION ALL ".join(cats + nums)


def walk(src: str, models_sql: str) -> str:
    """CTEs ``lv`` (long values), ``walk`` and ``leaf``: every row of
    ``src`` walked down every tree of the selected models.  ``leaf`` has
    (ticket_id, model, kind, tree_id, value, bias)."""
    return f"""
lv AS ({long_features(src)}),
nodes AS (SELECT * FROM tree_nodes WHERE {models_sql}),
walk(ticket_id, model, tree_id, node_id) AS (
  SELECT s.ticket_id, t.model, t.tree_id, 0 FROM {src} s, (SELECT DISTINCT model, tree_id FROM nodes) t
  UNION ALL
  SELECT w.ticket_id, w.model, w.tree_id,
         CASE WHEN (v.value IS NULL AND n.missing_left)
                OR (v.value IS NOT NULL AND n.threshold IS NOT NULL AND CAST(v.value AS DOUBLE) <= n.threshold)
                OR (v.value IS NOT NULL AND n.categories IS NOT NULL AND list_contains(n.categories, v.value))
              THEN n.left_id ELSE n.right_id END
  FROM walk w
  JOIN nodes n ON n.model = w.model AND n.tree_id = w.tree_id AND n.node_id = w.node_id AND n.left_id IS NOT NULL
  LEFT JOIN lv v ON v.ticket_id = w.ticket_id AND v.feature = n.feature
),
leaf AS (
  SELECT w.ticket_id, n.model, n.kind, n.tree_id, n.value, n.bias
  FROM walk w JOIN nodes n ON n.model = w.model AND n.tree_id = w.tree_id AND n.node_id = w.node_id
  WHERE n.left_id IS NULL
),
scores AS (
  SELECT ticket_id, model,
         CASE WHEN any_value(kind) = 'tree' THEN any_value(value)
              WHEN any_value(kind) = 'forest' THEN avg(value)
              ELSE 1 / (1 + exp(-(any_value(bias) + sum(value)))) END AS score
  FROM leaf GROUP BY ticket_id, model
)"""


def quota(counts: str, num: int, den: int, n_col: str = "n_c", out: str = "leave_c") -> str:
    """SELECT over ``counts`` (fraud, n_c) adding ``out``: the rows of each
    class that leave when ``ceil(num/den * n)`` rows are taken out, with the
    stay-side largest-remainder rule (higher class first on a tie)."""
    return f"""
SELECT fraud, {n_col}, {n_col} - keep_c AS {out} FROM (
  SELECT fraud, {n_col}, base + CASE WHEN rk <= leftover THEN 1 ELSE 0 END AS keep_c FROM (
    SELECT fraud, {n_col}, base, stay - sum(base) OVER () AS leftover,
           row_number() OVER (ORDER BY rem DESC, fraud DESC) AS rk FROM (
      SELECT fraud, {n_col}, stay, (stay * {n_col}) // n AS base, (stay * {n_col}) % n AS rem FROM (
        SELECT fraud, {n_col}, n, n - ((n * {num} + {den} - 1) // {den}) AS stay FROM (
          SELECT fraud, {n_col}, sum({n_col}) OVER () AS n FROM {counts})))))"""


def stratified_split(src: str = "lab", num: int = 3, den: int = 10, seed: str = "'15'") -> str:
    """CTEs ``cnt``, ``q`` and ``sp`` (every column of ``src`` plus split)."""
    return f"""
cnt AS (SELECT fraud, count(*) AS n_c FROM {src} GROUP BY fraud),
q AS ({quota('cnt', num, den)}),
ranked AS (SELECT s.*, row_number() OVER (PARTITION BY s.fraud ORDER BY {h(seed, 's.ticket_id')}, s.ticket_id) AS rn
           FROM {src} s),
sp AS (SELECT r.* EXCLUDE (rn), CASE WHEN r.rn <= q.leave_c THEN 'test' ELSE 'train' END AS split
       FROM ranked r JOIN q USING (fraud))"""
