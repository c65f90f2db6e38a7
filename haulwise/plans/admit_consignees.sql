WITH judged AS (
    SELECT DISTINCT consignee_id, name, city, email, CASE
        WHEN coalesce(name, '') = '' THEN 'required:name'
        WHEN coalesce(city, '') = '' THEN 'required:city'
        WHEN coalesce(email, '') = '' THEN 'required:email'
        WHEN length(consignee_id) > 11 THEN 'width:consignee_id'
        WHEN length(name) > 30 THEN 'width:name'
        WHEN length(city) > 20 THEN 'width:city'
        WHEN length(email) > 30 THEN 'width:email'
        WHEN NOT regexp_matches(email, '^[A-Za-z0-9_].*@[A-Za-z0-9_]', 's') THEN 'pattern:email' END AS r
    FROM consignee
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY email, r IS NULL ORDER BY consignee_id) AS n FROM judged),
final AS (SELECT *, CASE WHEN r IS NULL AND n > 1 THEN 'unique:email' ELSE r END AS reason FROM ranked)
SELECT consignee_id, name, city, email, reason IS NULL AS accepted, reason FROM final
