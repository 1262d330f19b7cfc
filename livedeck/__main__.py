from livedeck.cli import main

main()
