SELECT DISTINCT custody_id AS sample_number, additional_location_info AS event_name, activity_comment AS notes
FROM prior_results WHERE lab_id = 'TESTAMC_AZ'
