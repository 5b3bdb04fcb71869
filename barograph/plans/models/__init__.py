"""Models trained on the curated table. Each model is saved, and scoring uses the saved model."""
