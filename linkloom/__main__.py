from linkloom.cli import main

main()
