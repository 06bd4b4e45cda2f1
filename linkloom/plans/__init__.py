"""Query plan helpers shared by the operators: checkpointing, skew joins, global ordering and iteration."""
