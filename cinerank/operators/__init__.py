"""DataFrame-to-DataFrame operators: statistics, candidates, factor models, scoring,
recommendation, train/holdout splits, evaluation and the model lifecycle."""
