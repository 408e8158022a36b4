from termhouse.cli import main

raise SystemExit(main())
