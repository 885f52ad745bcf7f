"""Daily entry points: compose the operators, store their results, return what was stored."""
