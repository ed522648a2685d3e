import sys

from voxtriage.cli import main

sys.exit(main())
