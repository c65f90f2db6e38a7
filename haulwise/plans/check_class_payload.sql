SELECT DISTINCT tbl, row_key, rule FROM (
    SELECT 'vehicle' AS tbl, coalesce(CAST(plate AS VARCHAR), '') AS row_key, 'class_payload' AS rule FROM vehicle WHERE vehicle_class IS NOT NULL AND payload IS NOT NULL AND payload IS DISTINCT FROM (CASE lower(vehicle_class) WHEN 'van' THEN 100 WHEN 'rigid' THEN 200 WHEN 'semi' THEN 450 WHEN 'road_train' THEN 700 END)
)
