"""Pack documents into fixed-length token sequences for training."""
