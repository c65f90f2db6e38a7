SELECT DISTINCT tbl, row_key, rule FROM (
    SELECT 'contract' AS tbl, coalesce(CAST(contract_id AS VARCHAR), '') AS row_key, 'contract_term' AS rule FROM contract WHERE contract_type IS NOT NULL AND NOT coalesce(CASE WHEN lower(contract_type) = 'permanent' THEN term_years IS NULL WHEN lower(contract_type) IN ('fixed_term', 'part_time', 'apprentice') THEN term_years IS NOT NULL ELSE false END, true)
)
