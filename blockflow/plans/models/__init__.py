"""Forecasting, imputation and other statistical models."""
