"""encore: an artist recommender for play-count data on Spark.

Play counts become per-listener ratings, an explicit alternating-least-squares model
is trained and compared on reproducible splits, and listeners get the best artists they
have not played yet, in batch or for a stream of listen requests whose feedback is
merged back to refresh the model.
"""
