SELECT exception_type, factor_dimension, factor_value, cases, case_share_pct, exposure_share_pct FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY exception_type ORDER BY case_share_pct DESC, estimated_recoverable DESC, factor_value) AS rn
    FROM factor_summary) WHERE rn = 1
