import sys

from roadlens.cli import main

sys.exit(main())
