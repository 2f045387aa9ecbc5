import sys

from boxtally.cli import main

sys.exit(main())
