"""Churn models: encoding, scaling, splitting, fitting, scoring and explaining."""
