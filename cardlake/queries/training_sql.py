"""DuckDB reference SQL for the training queries that can be expressed in SQL."""

BALANCED_WEIGHTS = """
SELECT event_id, class,
       count(*) OVER () / (count(DISTINCT class) OVER () * count(*) OVER (PARTITION BY class))
           AS class_weight
FROM card_transactions"""
