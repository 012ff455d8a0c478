-- The predictions that can be judged.
SELECT * FROM grid_predictions WHERE target IN (0, 1) AND probability BETWEEN 0 AND 1
