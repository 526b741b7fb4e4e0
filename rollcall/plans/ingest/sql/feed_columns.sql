-- The columns of each feed, in file order.
SELECT *
FROM (
    VALUES ('operators', ['operator_id', 'operator_name', 'operator_type', 'region', 'license_number',
                          'license_status', 'licensed_capacity', 'license_start_date', 'contact_email']),
           ('facilities', ['facility_id', 'operator_id', 'facility_name', 'street_address', 'city', 'postal_code',
                           'room_count', 'opened_date']),
           ('enrollment', ['enrollment_id', 'facility_id', 'enrollment_month', 'age_band', 'enrolled_count',
                           'subsidized_count', 'record_created']),
           ('subsidy_claims', ['claim_id', 'facility_id', 'claim_month', 'claimed_children', 'claim_amount',
                               'submitted_date', 'claim_status']),
           ('inspections', ['inspection_id', 'operator_id', 'inspection_date', 'inspector_id', 'result',
                            'finding_summary', 'follow_up_required'])
) AS feeds(feed, column_names)
