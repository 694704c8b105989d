"""Inputs and outputs: tables, validation, node models, result tables."""
