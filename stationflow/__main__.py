"""Run the load from the command line; see ``stationflow.cli``."""

import sys

from stationflow.cli import main

sys.exit(main())
