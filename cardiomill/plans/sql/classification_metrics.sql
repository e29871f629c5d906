-- with: predictions, classification_scores
SELECT * FROM classification_scores
