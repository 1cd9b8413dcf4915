"""Spark-native incremental ELT and analytics for an online marketplace.

Raw marketplace tables (customers, sellers, products, orders, items, payments,
reviews, geolocation, category translation) are extracted with resumable
cursors, landed as dated JSON batches, loaded with bad records set aside, and
refined through typed (bronze), cleansed (silver) and dimensional (gold)
layers into a star schema. Every step is a DataFrame transformation that
Catalyst plans and Spark executes at cluster scale.
"""

__version__ = "0.1.0"
