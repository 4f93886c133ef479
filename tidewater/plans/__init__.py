"""Warehouse models and analytics questions, each a function of a session and a data folder."""
