SELECT detection_key, exception_type || ' · Case ' || detection_key AS title,
       'Case ' || detection_key || ': ' || exception_type || '. Estimated recoverable value: $'
       || format('{:,.2f}', estimated_recoverable) || '. Recommended action: ' || COALESCE(recommended_action, '') AS description
FROM current_cases
