"""Weather text generation: daily reports, training pairs, a trained report writer and scoring."""
