-- One row per term in the column text of the table texts.
-- DuckDB 2.0 can stall when both sides of this join read one shared copy of many tokens.
WITH tokens AS NOT MATERIALIZED ($tokens)
SELECT * EXCLUDE (is_stop) FROM tokens JOIN ($stems) USING (token) WHERE NOT is_stop
