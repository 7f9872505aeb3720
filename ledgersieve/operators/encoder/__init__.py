"""A graph convolutional encoder (Kipf and Welling, 2017) with training and inference on Spark.

Node vectors stay in DataFrames throughout. Only the few thousand model parameters, and aggregates of the same
size, pass through the driver.
"""
