-- Distinct names of datasets whose is_active is true or NULL, sorted.
SELECT DISTINCT dataset_name FROM dq_datasets WHERE coalesce(is_active, true)
ORDER BY dataset_name
