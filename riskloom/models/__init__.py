"""The per-symbol recurrent volatility model, as a NumPy kernel run inside pandas UDFs."""
