from rungboard.cli import main

main()
