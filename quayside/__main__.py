"""``python -m quayside <job> ...``: see :mod:`quayside.cli`."""

import sys

from quayside.cli import main

main(sys.argv[1:])
