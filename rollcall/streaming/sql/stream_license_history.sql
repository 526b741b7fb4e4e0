SELECT operator_id, valid_from, valid_to, licensed_capacity, license_status, is_current FROM dim_operator_history
