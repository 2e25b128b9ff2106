"""Maintain a card-payment data warehouse on Spark and report suspicious transactions."""
