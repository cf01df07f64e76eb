"""Jobs on `posts`, short public messages, and the `lexicon` that scores their words."""
