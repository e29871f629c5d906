-- with: predictions, regression_scores
SELECT * FROM regression_scores
