-- validate_column_mapping: problems in the mapping seed; empty for a clean mapping.
SELECT raw_table_name, raw_column_name, 'null_field' AS problem FROM column_mapping
WHERE raw_table_name IS NULL OR raw_column_name IS NULL OR target_column_name IS NULL
  OR target_data_type IS NULL OR target_order_num IS NULL
UNION ALL
SELECT raw_table_name, raw_column_name, 'unknown_type' FROM column_mapping
WHERE target_data_type NOT IN ('VARCHAR', 'NUMBER', 'BOOLEAN', 'TIMESTAMP_NTZ', 'DATE')
UNION ALL
SELECT raw_table_name, raw_column_name, 'duplicate_order' FROM (
  SELECT *, count(*) OVER (PARTITION BY raw_table_name, target_order_num) AS n FROM column_mapping
  WHERE raw_table_name IS NOT NULL AND target_order_num IS NOT NULL) WHERE n > 1
UNION ALL
SELECT raw_table_name, raw_column_name, 'duplicate_target' FROM (
  SELECT *, count(*) OVER (PARTITION BY raw_table_name, target_column_name) AS n FROM column_mapping
  WHERE raw_table_name IS NOT NULL AND target_column_name IS NOT NULL) WHERE n > 1
