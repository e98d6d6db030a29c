"""ML jobs on historical tickets: risk scoring, regression, classification, forecasting, clustering and topics.

Model-based jobs train on incidents before `learn_until`, save the model, score the remaining
incidents with the saved model, and log evaluation metrics. With `retrain=False` they load the model
saved by a previous run in the same `output_dir`.
"""
