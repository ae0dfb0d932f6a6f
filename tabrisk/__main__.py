from tabrisk.cli import main

main()
