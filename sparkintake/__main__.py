from sparkintake.cli import main

main()
