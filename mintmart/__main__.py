import sys

from mintmart.cli import main

sys.exit(main())
