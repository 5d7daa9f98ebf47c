import sys

from journeylens.cli import main

sys.exit(main())
