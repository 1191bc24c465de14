"""DuckDB SQL for the model explanation queries, with Shapley values summed over all coalitions."""

from secondbite.queries.scores_sql import (
    BATCH_INPUTS,
    IS_LATEST,
    LISTED_BATCH_INPUTS,
    SPLITS,
    leaf_assignments,
    scores,
)

# Each coalition is encoded as a bitmask of the tree levels that split on its features.
SHAP_CONTRIBUTIONS = f"""
    WITH cells AS (
        SELECT round_no, generate_subscripts(leaf_values, 1) - 1 AS leaf,
               unnest(leaf_values) AS leaf_value, unnest(leaf_weights) AS weight
        FROM model_trees WHERE {IS_LATEST}),
    levels AS (SELECT * FROM {SPLITS} WHERE {IS_LATEST}),
    players AS (SELECT round_no, feature, bit_or(level_bit) AS own FROM levels GROUP BY ALL),
    coalitions AS (
        SELECT round_no, leaf AS known, count(*)::INTEGER AS n_players,
               (count(*) FILTER (leaf & own > 0))::INTEGER AS n_members
        FROM cells JOIN players USING (round_no)
        GROUP BY round_no, leaf HAVING bool_and(leaf & own IN (0, own))),
    branches AS (
        SELECT round_no, leaf, leaf_value, level_bit,
               sum(weight) OVER (PARTITION BY round_no, level_bit, leaf % (2 * level_bit))
               / sum(weight) OVER (PARTITION BY round_no, level_bit, leaf % level_bit) AS chance
        FROM cells JOIN levels USING (round_no)),
    worths AS MATERIALIZED (
        SELECT round_no, known, leaf,
               sum(part) OVER (PARTITION BY round_no, known, leaf & known) AS worth
        FROM (SELECT round_no, known, leaf,
                     leaf_value * product(if(known & level_bit > 0, 1, chance)) AS part
              FROM coalitions JOIN branches USING (round_no)
              GROUP BY round_no, known, leaf, leaf_value)),
    joinings AS MATERIALIZED (
        SELECT round_no, feature, known, known | own AS joined,
               factorial(n_members) * factorial(n_players - n_members - 1) / factorial(n_players)
                   AS chance
        FROM coalitions JOIN players USING (round_no) WHERE known & own = 0),
    by_leaf AS MATERIALIZED (
        SELECT j.round_no, without.leaf, feature,
               sum(chance * (with_it.worth - without.worth)) AS gain
        FROM joinings j JOIN worths without USING (round_no, known)
        JOIN worths with_it
          ON with_it.round_no = j.round_no AND with_it.known = joined
         AND with_it.leaf = without.leaf
        GROUP BY ALL),
    by_customer AS (
        SELECT customer_id, feature, sum(gain) AS gain
        FROM {leaf_assignments(BATCH_INPUTS)} JOIN by_leaf USING (round_no, leaf) GROUP BY ALL)
    SELECT customer_id, feature, value AS feature_value, coalesce(gain, 0) AS contribution,
           (SELECT bias FROM saved_models WHERE {IS_LATEST})
           + (SELECT sum(mean) FROM (SELECT sum(leaf_value * weight) / sum(weight) AS mean
                                     FROM cells GROUP BY round_no)) AS base_value
    FROM {LISTED_BATCH_INPUTS} LEFT JOIN by_customer USING (customer_id, feature)"""

SHAP_IMPORTANCE = f"""
    SELECT feature, avg(abs(contribution)) AS mean_abs_contribution,
           row_number() OVER (ORDER BY mean_abs_contribution DESC, feature)::INTEGER
               AS importance_rank
    FROM ({SHAP_CONTRIBUTIONS}) GROUP BY feature"""

SHAP_VALUE_SUMMARY = f"""
    SELECT feature, value_bin, count(*) AS n_customers, avg(feature_value) AS mean_value,
           avg(contribution) AS mean_contribution, min(contribution) AS min_contribution,
           max(contribution) AS max_contribution
    FROM (SELECT *,
                 rank() OVER (PARTITION BY feature ORDER BY round(feature_value, 9)) - 1 AS below,
                 (1 + 5 * below // count(*) OVER (PARTITION BY feature))::INTEGER AS value_bin
          FROM ({SHAP_CONTRIBUTIONS}))
    GROUP BY feature, value_bin"""

CUSTOMER_TOP_REASONS = f"""
    SELECT customer_id,
           row_number() OVER (PARTITION BY customer_id
                              ORDER BY round(abs(contribution), 9) DESC, feature)::INTEGER
               AS reason_no,
           feature, feature_value, contribution, base_value, p AS probability
    FROM ({SHAP_CONTRIBUTIONS}) JOIN {scores(BATCH_INPUTS)} USING (customer_id)
    QUALIFY reason_no <= 3"""
