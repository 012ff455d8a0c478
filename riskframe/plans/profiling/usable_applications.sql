-- Applications with a 0/1 target and without the 'XNA' gender.
SELECT * FROM applications WHERE target IN (0, 1) AND code_gender IS DISTINCT FROM 'XNA'
