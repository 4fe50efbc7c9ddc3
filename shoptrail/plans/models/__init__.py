"""Models trained on the log.

Predictive models train only on rows before a ``cutoff`` date and report actual outcomes from that date
onward alongside their predictions, so every run is also a holdout evaluation.
"""

from datetime import date

DEFAULT_CUTOFF = date(2024, 3, 11)
