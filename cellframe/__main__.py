import sys

from cellframe.cli import main

sys.exit(main())
