from lapwise.cli import main

main()
