SELECT *, CAST(row_number() OVER (PARTITION BY dimension ORDER BY option_value) AS INT) AS position,
       row_number() OVER (
           PARTITION BY dimension
           ORDER BY (dimension = 'role_type' AND option_value = 'data_engineering') DESC, option_value
       ) = 1 AS is_default
FROM {{distinct_dimensions}}
