"""Models trained on daily prices."""
