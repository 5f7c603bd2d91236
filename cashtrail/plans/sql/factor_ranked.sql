SELECT * FROM factor_summary ORDER BY exception_type, case_share_pct DESC, estimated_recoverable DESC
