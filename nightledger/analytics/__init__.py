"""Analytics that complement the fraud rules: identity graphs, sketches and model-based scoring."""
