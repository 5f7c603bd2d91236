SELECT * FROM factor_summary
