import sys

from stressledger.cli import main

sys.exit(main())
