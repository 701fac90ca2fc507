"""Count-based language models, trained on a corpus and used to score whole texts."""
