SELECT detection_key, exception_type, status, actual_recovered, resolution_days FROM outcomes
