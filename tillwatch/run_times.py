"""Run timestamps for the predefined queries, fixed so that results are reproducible.

The underlying jobs take their run time as an argument.
"""

from datetime import datetime

# The transform run that processes the full raw table.
RUN_TIME = datetime(2024, 3, 1)

# The previous run, from which incremental jobs start. It covers the rows loaded before this time.
PREVIOUS_RUN_TIME = datetime(2024, 2, 26)

# The load that ingests new documents into the raw table.
LOAD_TIME = datetime(2024, 3, 15)
