-- uses: history_slot_values
SELECT v.*,
       if(lower(var_name) IN (SELECT lower(group_name) FROM history_slot_columns), 'overflow', 'no_group') AS reason
FROM history_values v ANTI JOIN history_slot_values USING (response_id)
