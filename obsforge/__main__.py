from obsforge.cli import main

raise SystemExit(main())
