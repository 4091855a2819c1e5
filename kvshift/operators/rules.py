"""Rename rules that feed into each other: following chains to their final names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# One row per step of every chain: a step follows the rule of the current name, unless that rule
# maps the name to itself.  A step onto a name already seen marks the chain cyclic and ends it.
RENAME_CHAINS_SQL = """
WITH RECURSIVE chain(profile, scope, old_name, at, seen, hops, cyclic) MAX RECURSION LEVEL {longest} AS (
  SELECT profile, scope, old_name, old_name, array(old_name), 0, false
  FROM {rules} WHERE action = 'rename'
  UNION ALL
  SELECT c.profile, c.scope, c.old_name, r.new_name, array_append(c.seen, r.new_name), c.hops + 1,
         array_contains(c.seen, r.new_name)
  FROM chain c JOIN {rules} r
    ON r.action = 'rename' AND r.profile = c.profile AND r.scope = c.scope AND r.old_name = c.at
  WHERE NOT c.cyclic AND r.new_name IS NOT NULL AND r.new_name <> r.old_name
)
SELECT profile, scope, old_name,
       CASE WHEN bool_or(cyclic) THEN NULL ELSE max_by(at, hops) END AS final_name,
       CAST(max(hops) AS INT) AS hops,
       bool_or(cyclic) AS cyclic
FROM chain
GROUP BY profile, scope, old_name
"""


def resolve_rename_chains(spark: SparkSession, rules: DataFrame) -> DataFrame:
    """For each rename rule: where its chain stops, how many renames changed the name, and whether
    the chain returns to a name it already visited (then it has no final name)."""
    # A chain visits each rule once at most.
    longest = rules.count() + 2
    return spark.sql(RENAME_CHAINS_SQL.replace("{longest}", str(longest)), rules=rules)
