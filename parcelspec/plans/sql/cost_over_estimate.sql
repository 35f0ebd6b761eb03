SELECT * FROM cost_gaps WHERE cost_gap > 0 ORDER BY deviation DESC
