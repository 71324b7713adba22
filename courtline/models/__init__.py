"""MLlib training, tuning, evaluation and scoring."""
