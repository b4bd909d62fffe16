import sys

from piptide.cli import main

sys.exit(main())
