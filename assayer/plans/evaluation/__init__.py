"""Jobs on `eval_cases`, the validation logs produced by classifiers."""
